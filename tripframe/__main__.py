from tripframe.cli import main

main()
